"""Jobs that prepare text corpora for language-model training.

Every operator takes a DataFrame of documents with an id column and a text
column.  Documents are read whole; a null text counts as empty.  Rows that
agree in both id and text are one document delivered twice and get the same
result.  Columns an operator does not need are ignored or carried along
untouched, whatever their names.
"""

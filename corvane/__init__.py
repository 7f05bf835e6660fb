"""corvane: batch and streaming data jobs on Spark DataFrames.

Four families of work, each built from Spark's own column expressions,
joins, aggregates and windows so that Catalyst plans and distributes them:

* co-rating: pair the items that the same users rated (``operators.corating``)
  and derive similarity, support and recommendation tables from the pairs;
* weighted directed graphs: cheapest routes, reachability, components and
  ranks (``operators.graph``);
* person names: validate, parse, order, match and lay out ``Family,Given``
  names (``functions.names``, ``operators.names``);
* catalog reports: exact row counts and column signatures of a set of tables
  or of an exported database catalog (``operators.catalog``).

``plans`` holds whole jobs that read a data set folder and return a result
DataFrame; ``streaming`` holds the Structured Streaming versions.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]

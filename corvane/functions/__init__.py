"""Column expressions shared by the jobs.  All are built-in Spark
expressions, so they compile into whole-stage code and never run Python."""

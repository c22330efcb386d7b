"""Column expressions shared by the jobs: time arithmetic, text cleaning and
usage-record validation.  All are built-in Spark expressions, so they run in
whole-stage generated code on the executors."""

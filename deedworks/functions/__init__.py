"""Row-level transformations, nearly all implemented as Spark SQL expressions."""

"""Column functions (``Column -> Column``), all built from Spark SQL expressions."""

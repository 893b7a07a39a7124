"""Jobs: each function takes ``(spark, folder)``, reads the tables it needs from the
folder of Parquet datasets and returns its result as a DataFrame.  The pure
``DataFrame -> DataFrame`` transforms they use sit beside them."""

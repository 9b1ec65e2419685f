"""Ready-to-run jobs: each function takes ``(spark, base_dir)``, reads the tables it needs
from ``base_dir`` and returns its result as a DataFrame.  Jobs that persist output write
under the shared folder named by ``spark.checkpoint.dir``."""

"""Models trained on crawl data, using Spark for feature engineering and MLlib for fitting."""

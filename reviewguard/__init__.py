"""Review integrity analytics on Spark.

Cleans and deduplicates raw critic-review feeds, puts free-form ratings on one
scale, builds review- and critic-level feature marts, trains text models and an
isolation-forest detector, and reports on data quality, critics, films and
studios.  Every job is a DataFrame transformation or a Spark ML stage.
"""

__all__ = ["config", "schemas"]

"""threadvec: content-based community recommendation on Spark.

The package turns comment text into word-vector profiles of authors and
communities, finds the most cosine-similar communities for every key, and
publishes the ranked lists to key-value stores.  Every step is a Spark
DataFrame job; see the README for the module map.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"

"""emporium: an e-commerce analytics warehouse on Apache Spark.

Loads raw marketplace exports, profiles them, holds them to data-quality
contracts, cleans and types them, builds a star schema of facts and
dimensions and answers revenue, seller, payment, review and delivery
questions.  Every step is a DataFrame function, so Spark plans and
distributes all of the work.
"""

__version__ = "0.1.0"

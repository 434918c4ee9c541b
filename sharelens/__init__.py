"""Market-panel analytics on Spark.

A market panel holds one value per competitor and quarter, such as
subscribers per platform. The library loads and checks panels (from stacked
export rows, export workbooks or a tidy table), measures market growth and
concentration, attributes gains, losses and share shifts to competitors,
segments competitors into growth regimes with k-means and explains the
segments with Shapley values. Every function returns a lazy Spark DataFrame.
"""

__version__ = "0.1.0"

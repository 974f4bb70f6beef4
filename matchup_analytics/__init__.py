"""Ice-hockey results, team statistics and betting prices, loaded and analysed on Spark."""

__version__ = "0.2.0"

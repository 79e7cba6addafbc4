"""Clean, normalize and analyze the exports of a goal-tracking app on Apache Spark."""

__version__ = "0.1.0"

"""Trade-journal analytics on Spark.

Turns landed spreadsheet exports of a stock trade log into a typed journal, derives risk and
profit metrics per trade, and reports returns, win rates, holdings and audits of the landed
data, all as native DataFrame plans.
"""

__version__ = "0.1.0"

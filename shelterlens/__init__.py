"""Shelter medical and operational analytics on Spark.

Monthly disease incidence against the population at risk, kitten mortality by age,
length of stay net of foster care, surgical and dental complication rates, surgery
waiting times and delayed euthanasia, each computed for any range of months in one
lazy Spark plan.
"""

__version__ = "0.1.0"

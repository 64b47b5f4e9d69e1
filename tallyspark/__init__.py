"""tallyspark: usage metering, rating and invoicing as Spark DataFrame jobs.

Every operator is a pure ``DataFrame -> DataFrame`` function that bills all
customers in one job.  Terms (plans, contracts, tiers) are data joined to the
event log; nothing loops over customers on the driver.
"""

__version__ = "0.1.0"

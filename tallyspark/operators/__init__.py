"""DataFrame -> DataFrame operators of metering, rating, invoicing and terms upkeep."""

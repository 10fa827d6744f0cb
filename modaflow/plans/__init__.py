"""Business pipelines: shop extract, dimensions, facts, market feeds, sales reports, forecasts."""

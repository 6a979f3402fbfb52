"""Hourly forecasts of orders, sales and non-campaign orders per fulfillment center and delivery type."""

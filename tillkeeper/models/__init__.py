"""Predictive models built on the shop's historical data, with training and inference on Spark."""

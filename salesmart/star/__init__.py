"""The star schema: four dimensions around one fact table of sales lines."""

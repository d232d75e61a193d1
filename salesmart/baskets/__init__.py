"""Market basket analysis. A basket is the set of product codes sold on one bill."""

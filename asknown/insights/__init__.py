"""Analytics and estimation: sketches, connected components, purchase scores and GMV forecasts."""

"""Market statistics built on the sales model: prices, volumes, trends and land use changes."""

"""Models trained on sales data: price index, valuation, unit type classification and market segmentation."""

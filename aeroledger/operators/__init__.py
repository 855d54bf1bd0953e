"""DataFrame-to-DataFrame jobs of the warehouse: cleansing, dimensions, facts, cube and checks."""

"""DataFrame-to-DataFrame transformations.

The input may be heavily skewed towards one currency, day or duplicated row. Raw rows are therefore
only aggregated with a map-side combine or sorted in partitions of bounded size. Windows
partitioned by currency alone process at most a few rows per day.
"""

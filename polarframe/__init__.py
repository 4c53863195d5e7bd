"""polarframe: Spark-native analytics for satellite laser-altimetry and ocean-profile data.

Catalog search, subsetting, array assembly, gridding, elevation-model
comparison and ocean-profile handling as DataFrame-to-DataFrame operators.
"""

__version__ = "0.1.0"

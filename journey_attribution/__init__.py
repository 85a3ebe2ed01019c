"""Multi-touch marketing attribution on Spark.

From raw tracker events the package resolves customer identities, labels
visits with marketing channels, builds the ordered channel paths that did
and did not end in a conversion, summarises them, and shares conversions and
revenue among channels to report return on ad spend.  Every step is a plain
function from DataFrames to a DataFrame built from Spark expressions, so the
whole pipeline is one lazy plan that Catalyst optimises end to end.
"""

from journey_attribution.config import AttributionConfig

__all__ = ["AttributionConfig"]

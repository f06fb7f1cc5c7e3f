"""crashlens: Spark jobs for large tables of road incidents.

Load, validate and clean incident records; derive calendar, weather and road
features; report by time, place and conditions; test which road features go
with higher severity; find geographic hotspots; score regional risk; train and
evaluate severity and distance models; and maintain the incident table from a
change feed, in batch or as a stream.

Every operator is a DataFrame-to-DataFrame function built from Spark SQL
expressions and MLlib estimators, so the work runs on the cluster and only
small statistics (means, centres, model parameters) reach the Spark driver.
"""

__all__ = ["schema"]

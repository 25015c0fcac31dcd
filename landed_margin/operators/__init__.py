"""DataFrame -> DataFrame operators of the warehouse build and the reports."""

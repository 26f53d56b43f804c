"""Writers that publish results: the report table and its CSV copy, staged tables."""

"""Full loads of the star schema, from extract to published reports."""

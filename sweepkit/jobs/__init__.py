"""Ready-made jobs over a site folder: each takes (spark, site_dir) and returns a
DataFrame. They bind the generic operators to the tables, clock and parameters of a
content site with a shop."""

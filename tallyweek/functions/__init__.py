"""Column expressions for parsing the site's raw values: integers, timestamps, links, markup and JSON."""

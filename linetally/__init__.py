"""linetally: batch analytics over raw text lines and workbook rows on Spark.

Web access logs, score lists, named totals, integer and text pairs, friend
adjacency lists and traffic workbooks become typed tables, reports,
orderings and graph measures. Every job is a Spark DataFrame plan: parsing
is built-in column expressions, grouping and joining are Spark shuffles, and
nothing passes through the driver.
"""

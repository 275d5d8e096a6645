"""DuckDB reference SQL used to test the RMSE of the mean-quality baseline."""

WINE_MEAN_BASELINE = """
WITH train AS (SELECT count(quality) AS n, avg(quality) AS mean FROM wines)
SELECT (SELECT n FROM train) AS n_train, (SELECT mean FROM train) AS mean_quality,
       count(quality) AS n_scored, sqrt(avg(pow(quality - (SELECT mean FROM train), 2))) AS rmse
FROM probe_wines
"""

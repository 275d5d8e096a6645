"""DuckDB reference SQL used to test the fitted wine transforms and the design matrix."""

from scorecellar.plans.wine.study_sql import (
    WHITE_INDICATOR,
    finite,
    log,
    long_form,
    skewness_by_feature,
    with_zscores,
)
from scorecellar.sources.tables import MEASUREMENTS

_DESKEWED_COLUMNS = ", ".join(
    f"""CASE WHEN '{name}' IN (SELECT feature FROM chosen)
             THEN {log(name)} ELSE {finite(name)} END AS {name}"""
    for name in MEASUREMENTS
)

WINE_LEARNED_DESKEW = f"""
WITH chosen AS MATERIALIZED (
    SELECT feature FROM ({skewness_by_feature(long_form("wines", logged=False))}) WHERE abs(skew) > 1)
SELECT source, sample_id, {_DESKEWED_COLUMNS}, quality, color
FROM (SELECT 'wines' AS source, * FROM wines UNION ALL SELECT 'probe_wines', * FROM probe_wines)
"""

WINE_FITTED_SCALER = f"""
SELECT row_id AS sample_id, feature, value - mean AS centered, value / sd AS scaled
FROM ({long_form("probe_wines", logged=True)})
LEFT JOIN (SELECT feature, any_value(mean) AS mean, any_value(sd) AS sd
           FROM ({with_zscores(long_form("wines", logged=True))}) GROUP BY feature) USING (feature)
"""

WINE_DESIGN_MATRIX = f"""
SELECT sample_id, {log("fixed_acidity")} AS fixed_acidity,
       {log("volatile_acidity")} AS volatile_acidity, {log("residual_sugar")} AS residual_sugar,
       {log("chlorides")} AS chlorides, {log("sulphates")} AS sulphates,
       {finite("citric_acid")} AS citric_acid,
       {finite("total_sulfur_dioxide")} AS total_sulfur_dioxide, {finite("ph")} AS ph,
       {finite("alcohol * density")} AS alcohol_density, {WHITE_INDICATOR} AS white, quality
FROM wines
"""

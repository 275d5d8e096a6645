"""DuckDB reference SQL used to test the graders' confusion matrices and metrics."""

_GRADES_CTES = """
WITH classes AS (SELECT DISTINCT quality AS class FROM wines WHERE quality IS NOT NULL),
graded AS (
    SELECT grader, grade, quality,
           coalesce(quality IS NOT NULL AND grade IN (SELECT class FROM classes), false) AS scored
    FROM wine_grades LEFT JOIN wines USING (sample_id)),
against_rest AS (
    SELECT grader, class, count(*) AS n,
           count(*) FILTER (grade = class AND quality = class) AS tp,
           count(*) FILTER (grade = class AND quality <> class) AS fp,
           count(*) FILTER (grade <> class AND quality = class) AS fn,
           count(*) FILTER (grade <> class AND quality <> class) AS tn
    FROM graded, classes WHERE scored GROUP BY ALL)
"""

GRADE_CONFUSION_MATRIX = f"""{_GRADES_CTES}
SELECT grader, p.class AS predicted, a.class AS actual,
       count(*) FILTER (grade = p.class AND quality = a.class) AS n
FROM graded, classes p, classes a WHERE scored GROUP BY ALL
"""

GRADE_OVERALL_METRICS = f"""{_GRADES_CTES},
totals AS (
    SELECT grader, count(*) FILTER (scored) AS n_scored, count(*) FILTER (NOT scored) AS n_dropped,
           avg((grade = quality)::INTEGER) FILTER (scored) AS accuracy,
           sqrt(avg(pow(grade::DOUBLE - quality, 2)) FILTER (scored)) AS rmse
    FROM graded GROUP BY grader),
chance AS (
    SELECT grader, max((tp + fn) / n) AS commonest, sum((tp + fp) / n * (tp + fn) / n) AS e
    FROM against_rest GROUP BY grader)
SELECT totals.grader, n_scored, n_dropped, accuracy, commonest AS no_information_rate, rmse,
       (accuracy - e) / nullif(1 - e, 0) AS kappa
FROM totals LEFT JOIN chance ON totals.grader IS NOT DISTINCT FROM chance.grader
"""

GRADE_CLASS_METRICS = f"""{_GRADES_CTES}
SELECT grader, class AS quality, tp, fp, fn, tn,
       tp / nullif(tp + fn, 0) AS sensitivity, tn / nullif(tn + fp, 0) AS specificity,
       tp / nullif(tp + fp, 0) AS ppv, tn / nullif(tn + fn, 0) AS npv,
       2 * ppv * sensitivity / nullif(ppv + sensitivity, 0) AS f1,
       (tp + fn) / n AS prevalence, tp / n AS detection_rate, (tp + fp) / n AS detection_prevalence,
       (sensitivity + specificity) / 2 AS balanced_accuracy
FROM against_rest
"""

GRADE_TEST_STATISTICS = f"""{_GRADES_CTES},
pairs AS (
    SELECT grader, count(*) AS n, count(*) FILTER (grade > quality) AS a,
           count(*) FILTER (grade < quality) AS b
    FROM graded WHERE scored GROUP BY grader, least(grade, quality), greatest(grade, quality))
SELECT grader, sum(n)::BIGINT AS n_scored, sum(n - a - b)::BIGINT AS n_correct,
       coalesce(sum(pow(a - b, 2) / nullif(a + b, 0)), 0) AS symmetry_stat,
       (count(*) FILTER (a + b > 0))::INTEGER AS symmetry_df
FROM pairs GROUP BY grader
"""

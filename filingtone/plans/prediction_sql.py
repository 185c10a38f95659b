"""DuckDB SQL equivalent of the deterministic prediction query."""

from filingtone.plans.shared_sql import days_to_case
from filingtone.plans.text_sql import CURRENT_TERMS_SQL

DISTRESS_TERMS_SQL = f"""
WITH terms AS (SELECT *, coalesce({days_to_case("t")} <= 730, false) AS failing FROM ({CURRENT_TERMS_SQL}) t),
totals AS (SELECT count(DISTINCT section_id) FILTER (failing) AS all_f,
                  count(DISTINCT section_id) FILTER (NOT failing) AS all_g FROM terms),
counts AS (SELECT token, count(*) FILTER (failing) AS f, count(*) FILTER (NOT failing) AS g
           FROM terms GROUP BY token)
SELECT token, f AS failing_sections, g AS other_sections,
       ((f + 0.5) / (all_f - f + 0.5)) / ((g + 0.5) / (all_g - g + 0.5)) AS odds_ratio
FROM counts, totals"""

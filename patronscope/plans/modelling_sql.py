"""DuckDB SQL for the rule-based baseline queries of :mod:`patronscope.plans.modelling`."""

from patronscope.plans.features_sql import CLEAN_ACCOUNTS
from patronscope.plans.fragments_sql import flag
from patronscope.plans.histories_sql import SUBSCRIBED_IN_2013

BASELINE_ACCURACY = f"""
WITH predicted AS (
    SELECT label, {flag("avg(label) OVER () > 0.5")} AS majority,
           {flag(SUBSCRIBED_IN_2013)} AS renewal, {flag("first_donated IS NOT NULL")} AS donor
    FROM train LEFT JOIN accounts USING (account_id))
SELECT rule, count(*) FILTER (prediction = 1 AND label = 1) AS true_positives,
       count(*) FILTER (prediction = 1 AND label = 0) AS false_positives,
       count(*) FILTER (prediction = 0 AND label = 1) AS false_negatives,
       count(*) FILTER (prediction = 0 AND label = 0) AS true_negatives,
       (true_positives + true_negatives) / count(*) AS accuracy
FROM predicted UNPIVOT (prediction FOR rule IN (majority, renewal, donor)) GROUP BY rule
"""

SUBSCRIBER_RULE_ACCURACY = f"""
SELECT has_donated, count(*) AS n_accounts,
       avg({flag("has_subscription_history = label")}) AS accuracy
FROM ({CLEAN_ACCOUNTS}) GROUP BY has_donated
"""

"""DuckDB SQL for the queries of :mod:`patronscope.plans.histories`."""

from patronscope.plans.features_sql import ZIP_DIMENSION
from patronscope.plans.fragments_sql import (
    PRIMARY_ZIP,
    account_years_subquery,
    flag,
    number,
    history_subquery,
    safe_divide,
    null_safe_equals,
    year,
)

TICKET_HISTORY = f"""
SELECT * EXCLUDE (y), y AS season_start_year, {number("price_level")} AS price_level_numeric,
       {flag("lower(multiple_tickets) = 'yes'")} AS is_multiple_ticket
FROM {history_subquery("tickets")}
"""

LABELLED_TICKETS = f"""
SELECT train.*, t.* EXCLUDE (account_id), {flag("t.account_id IS NOT NULL")} AS has_ticket
FROM train LEFT JOIN tickets t ON t.account_id = train.account_id
"""

TICKET_CONCERT_JOIN = f"""
SELECT account_id, t.season, t.set_no, t.location, no_seats, concert_name, who,
       {flag("concert_name IS NOT NULL")} AS has_concert_metadata
FROM {history_subquery("tickets")} t LEFT JOIN concerts c ON {null_safe_equals("t", "c")}
"""

MARKETING_SOURCE_SUMMARY = """
SELECT marketing_source, count(*) AS n_orders, coalesce(sum(no_seats), 0) AS total_seats,
       avg(no_seats) AS avg_seats, max(no_seats) AS max_seats, max(season) AS last_season,
       count(DISTINCT account_id) AS n_buyers, count(DISTINCT location) AS n_locations
FROM tickets WHERE marketing_source IS NOT NULL GROUP BY marketing_source
"""

MARKETING_SOURCE_FEATURES = f"""
WITH orders AS (SELECT * FROM {history_subquery("tickets")} WHERE account_id IS NOT NULL),
main AS (
    SELECT account_id, marketing_source AS main_source, count(*) AS main_orders
    FROM orders WHERE marketing_source IS NOT NULL GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY main_orders DESC, main_source) = 1)
SELECT account_id, count(*) AS n_orders, count(marketing_source) AS n_sourced_orders,
       count(DISTINCT marketing_source) AS n_sources, main_source,
       {safe_divide("main_orders", "count(*)")} AS main_source_share
FROM orders LEFT JOIN main USING (account_id) GROUP BY account_id, main_source, main_orders
"""

TICKET_BUYER_CONVERSION = f"""
SELECT bought AS first_ticket_year, count(*) AS n_prospects, count(subscribed) AS n_converted,
       n_converted / n_prospects AS conversion_rate,
       avg(subscribed - bought) AS avg_years_to_convert
FROM (SELECT account_id, min(y) AS bought FROM {account_years_subquery("tickets")} GROUP BY 1)
LEFT JOIN (SELECT account_id, min(y) AS subscribed FROM {account_years_subquery("subscriptions")} GROUP BY 1)
    USING (account_id)
WHERE NOT coalesce(subscribed <= bought, false) GROUP BY bought
"""

SUBSCRIPTION_PROFILE = f"""
SELECT account_id, count(*) AS n_subscriptions, count(DISTINCT package) AS n_packages,
       count(DISTINCT section) AS n_sections,
       first(package ORDER BY y DESC, package) FILTER (package IS NOT NULL AND y IS NOT NULL)
           AS latest_package,
       max({number("subscription_tier")}) AS max_tier,
       avg({flag("lower(multiple_subs) = 'yes'")}) AS share_multiple_subs
FROM {history_subquery("subscriptions")} WHERE account_id IS NOT NULL GROUP BY account_id
"""

SUBSCRIPTION_STREAKS = f"""
WITH years AS (
    SELECT *, {flag("lag(y) OVER (PARTITION BY account_id ORDER BY y) IS DISTINCT FROM y - 1")}
                  AS starts
    FROM {account_years_subquery("subscriptions")} WHERE y < 2014),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY account_id ORDER BY y) AS run FROM years),
sized AS (SELECT *, count(*) OVER (PARTITION BY account_id, run) AS run_length FROM numbered)
SELECT account_id, min(y) AS first_year, max(y) AS last_year, count(*) AS n_years,
       max(run)::BIGINT AS n_runs, max(run_length) AS longest_run,
       coalesce(max(run_length) FILTER (y = 2013), 0) AS current_run
FROM sized GROUP BY account_id
"""

RENEWAL_BY_SEASON = f"""
WITH years AS (
    SELECT *, min(y) OVER (PARTITION BY account_id) AS first_year FROM {account_years_subquery("subscriptions")})
SELECT s.y AS season_year, count(*) AS n_subscribers, count(*) FILTER (s.y = s.first_year) AS n_new,
       count(earlier.y) AS n_continuing, n_subscribers - n_new - n_continuing AS n_returning,
       count(later.y) AS n_renewed, n_renewed / n_subscribers AS renewal_rate
FROM years s
LEFT JOIN years earlier ON earlier.account_id = s.account_id AND earlier.y = s.y - 1
LEFT JOIN years later ON later.account_id = s.account_id AND later.y = s.y + 1
GROUP BY s.y
"""

SUBSCRIBER_CONCERTS = f"""
SELECT account_id, count(DISTINCT (s.season, s.location)) AS n_venue_seasons,
       count(DISTINCT (s.season, s.location)) FILTER (offered) AS n_matched,
       count(DISTINCT (c.season, c.set_no, c.location)) FILTER (offered) AS n_sets_offered,
       count(DISTINCT concert_name) AS unique_concert_names, count(DISTINCT what) AS unique_programs
FROM {history_subquery("subscriptions")} s
LEFT JOIN (SELECT *, true AS offered FROM concerts) c ON {null_safe_equals("s", "c", ("season", "location"))}
WHERE account_id IS NOT NULL GROUP BY account_id
"""

PERFORMER_AFFINITY = f"""
WITH billing AS (
    SELECT DISTINCT season, set_no, location, trim(unnest(string_split(who, ',')), ' ') AS performer
    FROM concerts),
heard AS (
    SELECT account_id, performer, count(*) AS n_orders
    FROM {history_subquery("tickets")} t JOIN billing b ON {null_safe_equals("t", "b")}
    WHERE account_id IS NOT NULL AND performer != '' GROUP BY 1, 2)
SELECT account_id,
       (row_number() OVER (PARTITION BY account_id ORDER BY n_orders DESC, performer))::INT
           AS position,
       performer, n_orders
FROM heard QUALIFY position <= 3
"""

CONCERT_ATTENDANCE = f"""
WITH orders AS (
    SELECT *, EXISTS (SELECT 1 FROM subscriptions s
                      WHERE s.account_id = t.account_id AND s.season = t.season) AS subscribed
    FROM tickets t)
SELECT c.season, c.set_no, c.location, count(subscribed) AS n_orders,
       coalesce(sum(no_seats), 0) AS total_seats, count(DISTINCT account_id) AS n_buyers,
       count(DISTINCT account_id) FILTER (subscribed) AS n_subscriber_buyers
FROM (SELECT DISTINCT season, set_no, location FROM concerts) c
LEFT JOIN orders o ON {null_safe_equals("c", "o")} GROUP BY 1, 2, 3
"""

DONOR_FEATURES = f"""
SELECT account_id, {safe_divide("amount_donated_lifetime", "no_donations_lifetime")} AS avg_gift,
       {safe_divide("amount_donated_2013", "amount_donated_lifetime")} AS share_donated_2013,
       {flag("amount_donated_2013 > 0")} AS donated_2013,
       (2014 - year(first_donated))::INT AS years_since_first_gift,
       {flag("year(first_donated) < subscribed")} AS gave_before_subscribing
FROM accounts
LEFT JOIN (SELECT account_id, min(y) AS subscribed FROM {account_years_subquery("subscriptions")} GROUP BY 1)
    USING (account_id)
"""

SUBSCRIBED_IN_2013 = """
account_id IN (SELECT account_id FROM subscriptions WHERE starts_with(season, '2013'))
"""

NEIGHBOURHOOD_FEATURES = f"""
WITH residents AS (
    SELECT account_id, {PRIMARY_ZIP} AS primary_zip, {flag(SUBSCRIBED_IN_2013)} AS subscribed
    FROM accounts),
counted AS (
    SELECT *, greatest(count(primary_zip) OVER area - 1, 0) AS n_neighbours,
           sum(subscribed) OVER area - subscribed AS subscribers
    FROM residents WINDOW area AS (PARTITION BY primary_zip))
SELECT account_id, primary_zip, n_neighbours,
       {safe_divide("subscribers", "n_neighbours")} AS neighbour_subscriber_share,
       {safe_divide("n_neighbours + 1", "estimatedpopulation")} AS patrons_per_resident,
       {safe_divide("totalwages", "taxreturnfiled")} AS wages_per_return
FROM counted LEFT JOIN ({ZIP_DIMENSION}) ON zipcode = primary_zip
"""

HISTORY_BY_CUTOFF = f"""
WITH targets AS (SELECT account_id, unnest([2010, 2011, 2012, 2013]) AS target_year FROM accounts),
held AS (
    SELECT account_id, target_year,
           coalesce(sum(no_seats) FILTER (y IS NULL OR y < target_year), 0) AS total_seats,
           count(DISTINCT season) FILTER (y IS NULL OR y < target_year) AS num_seasons,
           max({flag("y = target_year - 1")}) AS subscribed_last_year,
           max({flag("y = target_year")}) AS subscribed
    FROM targets LEFT JOIN (SELECT *, {year()} AS y FROM subscriptions) USING (account_id)
    GROUP BY 1, 2),
bought AS (
    SELECT account_id, target_year, count(*) AS orders, sum(no_seats) AS seats, max(y) AS last_year
    FROM targets JOIN (SELECT *, {year()} AS y FROM tickets) USING (account_id)
    WHERE y IS NULL OR y < target_year GROUP BY 1, 2)
SELECT account_id, target_year, total_seats, num_seasons, subscribed_last_year,
       coalesce(orders, 0) AS total_ticket_orders, coalesce(seats, 0) AS total_seats_ticket,
       coalesce(last_year, 0) AS last_ticket_season, subscribed
FROM held LEFT JOIN bought USING (account_id, target_year)
"""

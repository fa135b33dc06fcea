"""DuckDB reference queries for the privacy jobs."""

from lakeward.plans.shared_sql import mask, pseudonym, token, to_utc

DIGESTS = """
SELECT person_id, sha256(CAST(person_id AS VARCHAR)) AS id_digest, sha256(ssn) AS ssn_digest,
       sha256('s1' || ssn) AS ssn_salted
FROM people
"""

MASKS = f"""
SELECT person_id, branch, {mask("full_name")} AS full_name, {mask("address")} AS address, {mask("notes")} AS notes,
       {mask("phone", "*")} AS phone, {mask("postal_code", "#-")} AS postal_code
FROM people
"""

_UPDATED_AT_STRING = f"""strftime({to_utc("updated_at")}, '%Y-%m-%d %H:%M:%S')
    || CASE WHEN epoch_us(updated_at) % 1000000 = 0 THEN '' ELSE strftime({to_utc("updated_at")}, '.%f') END"""

TOKENS = f"""
SELECT person_id, {token("full_name")} AS name_token, {token("CAST(person_id AS VARCHAR)")} AS id_token,
       {token("strftime(birth_date, '%Y-%m-%d')")} AS birth_token,
       {token("CASE is_active WHEN true THEN 'True' WHEN false THEN 'False' END")} AS active_token,
       {token(_UPDATED_AT_STRING)} AS updated_token
FROM people
"""

EMAIL_PSEUDONYMS = f"""
SELECT person_id, email, coalesce({pseudonym("email")}, nullif(email, '')) AS pseudonymized_email FROM people
"""

PEOPLE_FOR_FINANCE_AND_SUPPORT = (
    "SELECT * EXCLUDE (ssn, birth_date, address) FROM people"
)

VISIBLE_COLUMNS_BY_ROLE = """
WITH counts AS (UNPIVOT (SELECT count(COLUMNS(*)) FROM people) ON COLUMNS(*) INTO NAME column_name VALUE filled),
roles AS (SELECT role_name FROM role_grants UNION SELECT NULL)
SELECT role_name, column_name, false AS granted, filled
FROM roles JOIN counts ON column_name NOT IN (SELECT column_name FROM role_grants)
UNION ALL
SELECT DISTINCT role_name, column_name, true, filled FROM role_grants JOIN counts USING (column_name)
"""

ANALYST_RELEASE = f"""
SELECT {token("CAST(person_id AS VARCHAR)")} AS person_token, sha256(account_code) AS account_code,
       {mask("full_name")} AS full_name, {mask("phone")} AS phone, {pseudonym("email")} AS pseudonymized_email,
       branch, is_active
FROM people
"""

ACTIVITY_BY_TOKEN = f"""
WITH activity AS (
    SELECT id, count(*) AS records, avg(value) FILTER (isfinite(value)) AS mean_value
    FROM batch_records WHERE id IS NOT NULL GROUP BY id
)
SELECT {token("id")} AS account_token, records, mean_value, count(person_id) AS persons,
       first(branch ORDER BY person_id) AS branch
FROM activity LEFT JOIN people ON account_code = id GROUP BY id, records, mean_value
"""

SAMPLED_RECORDS = f"""
SELECT {token("id")} AS account_token, ts, value, {mask("category")} AS category,
       EXISTS (SELECT 1 FROM people WHERE account_code = id) AS has_person
FROM batch_records WHERE account_token < '2'
"""

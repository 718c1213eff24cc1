-- Spreads each nature to all the later ones that it can reach, and keeps the least that arrives.
-- uses: keyed_plan, keyed_mapping
WITH RECURSIVE coded AS (
    SELECT DISTINCT nature_key, nature_code
    FROM keyed_plan
    WHERE nature_key IS NOT NULL AND nature_code IS NOT NULL
), reach(origin, nature_key) AS (
    SELECT nature_key, nature_key FROM coded
    UNION
    SELECT origin, linked.nature_key
    FROM reach JOIN coded USING (nature_key) JOIN coded linked USING (nature_code)
    WHERE linked.nature_key > origin
), members AS (
    SELECT nature_key, min(origin) AS family FROM reach GROUP BY ALL
), families AS (
    SELECT family, count(DISTINCT nature_key) AS name_count,
           count(DISTINCT nature_code) AS code_count,
           CASE WHEN count(DISTINCT nullif(group_name, '')) = 1 THEN max(group_name) END
               AS family_group
    FROM members JOIN coded USING (nature_key) LEFT JOIN keyed_mapping USING (nature_key)
    GROUP BY family
)
SELECT nature_key AS nature, families.* FROM members JOIN families USING (family)

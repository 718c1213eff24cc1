-- The first day of the month in which each snapshot was taken, where its name tells.
-- uses: whole_plan
SELECT DISTINCT snapshot_name,
       make_date(
           CAST(snapshot_name[-8:-5] AS INTEGER),
           list_position(
               string_split('Jan Fev Mar Abr Mai Jun Jul Ago Set Out Nov Dez', ' '),
               snapshot_name[-3:]
           ),
           1
       ) AS taken
FROM whole_plan
WHERE regexp_matches(snapshot_name, '\d{4}/(Jan|Fev|Mar|Abr|Mai|Jun|Jul|Ago|Set|Out|Nov|Dez)$')

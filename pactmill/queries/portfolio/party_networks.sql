-- Each party with the smallest party that it can reach.
WITH RECURSIVE names AS (
    SELECT path, unnest([extracted_fields.party_1_name, extracted_fields.party_2_name]) AS name
    FROM contract_register
),
signed AS (
    SELECT DISTINCT path, regexp_replace(
        translate(name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '^[\t-\r ]+|[\t-\r ]+$', '', 'g') AS party
    FROM names WHERE party != ''
),
links AS (SELECT DISTINCT a.party AS a, b.party AS b FROM signed a JOIN signed b USING (path)),
reached(party, origin) AS (
    SELECT a, a FROM links GROUP BY a HAVING min(b) = a
    UNION
    SELECT b, origin FROM reached JOIN links ON a = party WHERE b > origin
),
members AS (SELECT party, min(origin) AS network FROM reached GROUP BY party),
sizes AS (
    SELECT network, count(DISTINCT party) AS network_parties,
           count(DISTINCT path) AS network_contracts
    FROM members JOIN signed USING (party) GROUP BY network
)
SELECT party, network, network_parties, network_contracts FROM members JOIN sizes USING (network)

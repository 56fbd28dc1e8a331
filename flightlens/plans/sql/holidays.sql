-- Observed US federal holidays from 2000-01-01 to 2030-01-01, by rule.
SELECT obs AS d FROM (
    SELECT CASE isodow(d) WHEN 6 THEN d - 1 WHEN 7 THEN d + 1 ELSE d END AS obs
    FROM (SELECT CAST(x AS DATE) AS d FROM range(TIMESTAMP '1999-12-01', TIMESTAMP '2031-02-01', INTERVAL 1 DAY) t(x))
    WHERE (month(d) = 1 AND day(d) = 1) OR (month(d) = 7 AND day(d) = 4)
       OR (month(d) = 11 AND day(d) = 11) OR (month(d) = 12 AND day(d) = 25)
       OR (month(d) = 6 AND day(d) = 19 AND year(d) >= 2021)
    UNION
    SELECT d AS obs
    FROM (SELECT CAST(x AS DATE) AS d FROM range(TIMESTAMP '1999-12-01', TIMESTAMP '2031-02-01', INTERVAL 1 DAY) t(x))
    WHERE (month(d) = 1 AND isodow(d) = 1 AND day(d) BETWEEN 15 AND 21)
       OR (month(d) = 2 AND isodow(d) = 1 AND day(d) BETWEEN 15 AND 21)
       OR (month(d) = 5 AND isodow(d) = 1 AND day(d) >= 25)
       OR (month(d) = 9 AND isodow(d) = 1 AND day(d) <= 7)
       OR (month(d) = 10 AND isodow(d) = 1 AND day(d) BETWEEN 8 AND 14)
       OR (month(d) = 11 AND isodow(d) = 4 AND day(d) BETWEEN 22 AND 28)
) WHERE obs BETWEEN DATE '2000-01-01' AND DATE '2030-01-01'

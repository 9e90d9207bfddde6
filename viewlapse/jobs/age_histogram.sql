-- Thirty equal-width age bins from min to max; the last bin holds the maximum.
WITH a AS (SELECT age FROM subscribers WHERE age IS NOT NULL AND NOT isnan(age)),
     r AS (SELECT min(age) AS lo, max(age) AS hi, (max(age) - min(age)) / 30.0 AS w FROM a),
     bins AS (SELECT b::INTEGER AS bin FROM range(30) t(b)),
     placed AS (
       SELECT CASE WHEN r.w = 0 THEN 0 ELSE least(29, floor((a.age - r.lo) / r.w))::INTEGER END AS bin
       FROM a, r)
SELECT bins.bin, r.lo + bins.bin * r.w AS lower, r.lo + (bins.bin + 1) * r.w AS upper,
       (SELECT count(*) FROM placed p WHERE p.bin = bins.bin) AS records
FROM bins, r
WHERE r.w > 0 OR bins.bin = 0

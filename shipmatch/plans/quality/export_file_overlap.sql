WITH members AS (
  SELECT *, count(*) OVER (PARTITION BY source_file) AS size
  FROM (SELECT DISTINCT source_file, parcel_number FROM parcels WHERE parcel_number IS NOT NULL))
SELECT a.source_file AS file_a, b.source_file AS file_b, a.size AS size_a, b.size AS size_b, count(*) AS shared,
       count(*) / (a.size + b.size - count(*)) AS jaccard
FROM members a JOIN members b ON a.parcel_number = b.parcel_number AND a.source_file < b.source_file
GROUP BY 1, 2, 3, 4 HAVING jaccard >= 0.5

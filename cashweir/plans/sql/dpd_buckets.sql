SELECT *
FROM (
    VALUES ('0', 1, '-infinity'::DOUBLE, 0::DOUBLE), ('1-29', 2, 1, 29), ('30-59', 3, 30, 59), ('60-89', 4, 60, 89),
        ('90+', 5, 90, 'infinity'::DOUBLE)
) buckets(dpd_bucket, bucket_order, from_days, to_days)

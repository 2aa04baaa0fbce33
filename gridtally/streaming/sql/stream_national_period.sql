-- Once caught up, the live mart equals the batch one.
SELECT * FROM national_period

SELECT estacion, ts::DATE AS ts_date, count(*) AS n_rows, count(y_pred) AS predictions,
       sqrt(avg(abs_error ** 2)) AS rmse, avg(abs_error) AS mae, max(abs_error) AS max_error
FROM anomaly_flags
GROUP BY ALL

WITH bands AS (
    SELECT model_version, least(floor(probability * 100), 99)::INT AS band,
           count(*) AS examples, count(*) FILTER (did_convert) AS converted
    FROM {{labelled_scores}}
    GROUP BY ALL
),
pools AS (
    SELECT model_version, low.band AS low, high.band AS high,
           sum(high.converted) OVER pool / sum(high.examples) OVER pool AS rate
    FROM bands AS low JOIN bands AS high USING (model_version)
    WHERE low.band <= high.band
    WINDOW pool AS (PARTITION BY model_version, low.band ORDER BY high.band)
),
lowest AS (
    SELECT bands.*, low, min(rate) AS rate
    FROM bands JOIN pools USING (model_version) WHERE band BETWEEN low AND high GROUP BY ALL
)
SELECT model_version, band, examples, converted, max(rate) AS calibrated_probability FROM lowest GROUP BY ALL

-- Buildings with confidence >= 0.5; null and NaN never pass.
SELECT * FROM buildings WHERE confidence >= 0.5::DOUBLE AND NOT isnan(confidence)

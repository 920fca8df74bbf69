-- The column amount, as written in decimal, rounded half-up to cents.
CASE WHEN isfinite(amount) THEN amount::VARCHAR::DECIMAL(18, 2)::DOUBLE ELSE amount END

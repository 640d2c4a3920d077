-- Moves of more than ten times the pair's median move, by the logarithm of the quotient.
WITH keyed AS (
    SELECT fx_date, base, symbol, rate
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY fx_date, base, symbol ORDER BY load_ts DESC, rate DESC NULLS LAST) AS rn
        FROM fx_staging
        WHERE fx_date IS NOT NULL AND base IS NOT NULL AND symbol IS NOT NULL
    ) WHERE rn = 1 AND rate > 0
), moves AS (
    SELECT *, lag(rate) OVER (PARTITION BY base, symbol ORDER BY fx_date) AS previous_rate FROM keyed
), sized AS (
    SELECT *, abs(ln(CAST(rate AS DOUBLE) / CAST(previous_rate AS DOUBLE))) AS move FROM moves
), typical AS (SELECT base, symbol, median(move) AS typical_move FROM sized GROUP BY base, symbol)
SELECT fx_date, base, symbol, rate, previous_rate, move, typical_move
FROM sized JOIN typical USING (base, symbol) WHERE move > 10 * typical_move

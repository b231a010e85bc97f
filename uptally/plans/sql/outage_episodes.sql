-- The problems between two recoveries are one episode, which the later recovery ends.
SELECT
    check_name, min(start_clock) AS start_clock, end_clock,
    end_clock - min(start_clock) AS down_seconds, count(*) AS problems
FROM stream_outage_pairing
GROUP BY check_name, end_clock

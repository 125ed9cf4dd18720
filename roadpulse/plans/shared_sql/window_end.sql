-- The end, in epoch milliseconds, of the window that holds ts_ms.
(floor(ts_ms / (60000 * <minutes>))::BIGINT + 1) * 60000 * <minutes>

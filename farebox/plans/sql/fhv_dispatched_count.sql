-- For-hire trips naming a dispatching base.
SELECT COUNT(*) AS trips FROM fhv_trips WHERE dispatching_base_num IS NOT NULL

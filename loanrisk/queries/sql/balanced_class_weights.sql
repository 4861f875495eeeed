SELECT id, default_flag,
       count(*) OVER ()
           / (count(DISTINCT default_flag) OVER () * count(*) OVER (PARTITION BY default_flag))
           AS weight
FROM ({{examples}})

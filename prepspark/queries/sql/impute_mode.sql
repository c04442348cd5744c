WITH
-- include: people
SELECT passenger_id,
    coalesce(travel_class, (SELECT travel_class FROM people GROUP BY 1 ORDER BY count(travel_class) DESC, 1 LIMIT 1))
        AS travel_class,
    coalesce(age, (SELECT age FROM people GROUP BY 1 ORDER BY count(age) DESC, 1 LIMIT 1)) AS age,
    coalesce(ticket, (SELECT ticket FROM people GROUP BY 1 ORDER BY count(ticket) DESC, 1 LIMIT 1)) AS ticket,
    coalesce(cabin, (SELECT cabin FROM people GROUP BY 1 ORDER BY count(cabin) DESC, 1 LIMIT 1)) AS cabin,
    coalesce(port, (SELECT port FROM people GROUP BY 1 ORDER BY count(port) DESC, 1 LIMIT 1)) AS port,
    coalesce(hometown, (SELECT hometown FROM people GROUP BY 1 ORDER BY count(hometown) DESC, 1 LIMIT 1)) AS hometown,
    coalesce(insured, (SELECT insured FROM people GROUP BY 1 ORDER BY count(insured) DESC, 1 LIMIT 1)) AS insured,
    coalesce(booked_on, (SELECT booked_on FROM people GROUP BY 1 ORDER BY count(booked_on) DESC, 1 LIMIT 1))
        AS booked_on
FROM people

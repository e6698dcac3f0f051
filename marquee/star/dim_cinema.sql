SELECT id AS CinemaID_OLTP, name AS Name FROM cinema

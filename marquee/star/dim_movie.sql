SELECT id AS MovieID_OLTP, title AS Title, genre AS Genre FROM movie

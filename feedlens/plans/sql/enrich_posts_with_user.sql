-- Every cleaned post joined to every cleaned user row of its key.
SELECT p.*, u.user_name, u.age, u.date_joined
FROM clean_pin p JOIN clean_user u ON p.ind = u.ind

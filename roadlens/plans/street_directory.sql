-- Streets a user can choose, exactly as stored.
SELECT DISTINCT street FROM street_directory WHERE street IS NOT NULL

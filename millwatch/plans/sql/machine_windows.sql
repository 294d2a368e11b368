SELECT * FROM windows

SELECT * FROM kept_ratings WHERE NOT starts_with(_sourceFile, 'ratings/1999backup/')

SELECT * FROM flat_answers

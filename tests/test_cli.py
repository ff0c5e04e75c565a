"""Tests for the command-line interface."""

from filmweld.cli import main


def test_build_then_report(spark, tmp_path, capsys):
    input_dir = tmp_path / "input"
    output_dir = tmp_path / "output"
    input_dir.mkdir()
    (input_dir / "TMDB.csv").write_text(
        "title,genres,budget,revenue\nUp,Drama|War,500,1234567\n"
    )
    (input_dir / "letterboxd.csv").write_text("name,rating\nup,4\n")
    assert (
        main(["build", str(input_dir), str(output_dir), "--budget-floor", "100"]) == 0
    )
    export_path = output_dir / "export" / "movies_final.csv"
    assert export_path.read_text().splitlines()[1] == 'Up,"Drama, War",4.0,500,1234567'

    assert (
        main(["report", str(export_path), "--genres", "War", "--sort-by", "revenue"])
        == 0
    )
    stdout = capsys.readouterr().out
    assert "4.00" in stdout and "1,234,567" in stdout


def test_errors_print_message_and_return_nonzero_exit_code(spark, tmp_path, capsys):
    assert main(["report", str(tmp_path / "absent.csv")]) == 1
    assert main(["run", "genre_list", str(tmp_path), "--every", "1 minute"]) == 1
    missing_file_error, unsupported_option_error = capsys.readouterr().err.splitlines()
    assert (
        "absent.csv" in missing_file_error
        and "takes no pace" in unsupported_option_error
    )
